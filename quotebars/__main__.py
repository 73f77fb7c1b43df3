from quotebars.cli import main

main()
